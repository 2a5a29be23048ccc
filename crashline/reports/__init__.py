"""The standard chart-ready reports on the published incidents table."""
