"""Query plans: the jobs and queries built from the operators, one module per subject."""
