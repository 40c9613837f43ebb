"""Reading and writing: the event feed, dictionaries and result tables."""
