"""End-to-end jobs that validate arguments, compose operators and persist the results."""
