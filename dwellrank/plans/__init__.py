"""End-to-end batch pipelines that combine operators and models with validation, reporting and output."""
