"""Made-up log entries, pods, detections and indicators with expected rows written by hand."""

import datetime as dt
import json

from logsentry.operators import incidents
from logsentry.schemas import INPUT_SCHEMAS


def at(minutes, seconds=0.0):
    return dt.datetime(2026, 6, 1, 10) + dt.timedelta(minutes=minutes, seconds=seconds)


def _entry(i, when, received=None, proto=None, project="p", log="projects/p/logs/cloudaudit.googleapis.com%2Factivity"):
    labels = (project, None, None, None, None, None, None)
    return (i, when, received or when, None, log, ("project", labels), None, None, proto, None, None)


def _audit(deltas, who="ann", **extra):
    return json.dumps({"resourceName": "r", "authenticationInfo": {"principalEmail": who},
                       "serviceData": {"policyDelta": {"bindingDeltas": deltas}}, **extra})


def _delta(action, role="roles/viewer", member="user:m"):
    return {"action": action, "role": role, "member": member}


def test_cached_answers_are_used(spark):
    k = (at(0), "p", "c", "n", "s")
    prompts = spark.createDataFrame([(1, *k, 1, "m", "known"), (2, *k, 2, "m", "Known"), (3, *k, 3, "other", "known"),
                                     (4, *k, 4, "m", "Known")], INPUT_SCHEMAS["incident_prompts"])
    key = incidents.with_cache_key(prompts, "").filter("incident_id = 1").first().k
    cache = spark.createDataFrame([(key, "m", at(0), "answer")], INPUT_SCHEMAS["summary_cache"])
    assert sorted(r.incident_id for r in incidents.summary_cache_misses(prompts, cache).collect()) == [2, 3, 4]
    got = {r["rank"]: (r.response == "answer", r.cached) for r in incidents.summarize_incidents(prompts, cache).collect()}
    assert got == {1: (True, True), 2: (False, False), 3: (False, False), 4: (False, False)}
