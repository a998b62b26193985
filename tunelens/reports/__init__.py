"""Read-only reports on input quality, tune quality, player startups and identity resolution."""
