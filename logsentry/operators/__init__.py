"""Table-level operators: normalize, enrich, features, signals, scoring, rules, alerts, dashboards."""
