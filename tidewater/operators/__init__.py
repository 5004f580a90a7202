"""The data work: HR reports, customer model, sales, changes, checks, similarity."""
