"""Generic DataFrame operators that take column names as arguments and are independent of the pupil schema."""
