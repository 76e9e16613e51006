"""Title matching: duplicate detection, alias clustering, episode hierarchies and recommendations."""
