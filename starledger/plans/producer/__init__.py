"""Search for trending repositories and publish them as messages."""
