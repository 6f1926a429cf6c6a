"""The dimensional model: six dimensions, four fact tables and a bridge table, with aggregates and a catalog."""
