"""Jobs over a folder of tables, shared stage materialization, and whole-pipeline plans."""
