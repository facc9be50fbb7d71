"""Pipeline orchestration: the model DAG, publishing, the daily refresh and SQL views."""
