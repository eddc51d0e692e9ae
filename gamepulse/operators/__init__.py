"""DataFrame-to-DataFrame operators over raw messages and decoded events."""
