"""Column expressions: move notation, event recoding and date parsing."""
