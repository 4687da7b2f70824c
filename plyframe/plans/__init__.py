"""The chess jobs: load job, staging models, repairs, reports and checks."""
