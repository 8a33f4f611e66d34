"""The pipelines, one module per subject area, with their reference SQL."""
