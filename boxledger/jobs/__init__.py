"""End-to-end batch jobs that take their inputs and an output location."""
