"""Writers for versioned table sets, lookup layouts and SQL databases."""
