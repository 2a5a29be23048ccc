"""Outcomes, risk factors, trends and mergeable estimates."""
