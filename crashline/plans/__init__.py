"""The load pipeline: ingest deliveries into landing tables, then build and publish the incidents table."""
