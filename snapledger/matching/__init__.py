"""Record linkage to find corrections among the deletes and inserts that a load left unmatched."""
