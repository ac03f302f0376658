"""End-to-end jobs over the project's tables, each with plain SQL restating its answer."""
