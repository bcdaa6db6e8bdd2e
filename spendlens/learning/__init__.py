"""Models trained on tags, verdicts and customer activity."""
