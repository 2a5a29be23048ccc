"""Models trained on historical crashes and applied to later or incomplete records."""
