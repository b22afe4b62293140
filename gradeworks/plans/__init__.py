"""Grade processing jobs that combine the generic operators with pupil-specific columns, rules and outputs."""
