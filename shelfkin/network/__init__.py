"""The similarity network of members, based on their purchases."""
