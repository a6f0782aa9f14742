"""The warehouse's business rules, as pure transformations from one layer to the next."""
