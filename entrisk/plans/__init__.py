"""Jobs that compose operators into feature tables, reports and models."""
