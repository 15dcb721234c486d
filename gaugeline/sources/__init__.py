"""Input sources: streams from directories or topics, and static tables."""
