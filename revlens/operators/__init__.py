"""DataFrame -> DataFrame operators: cleaning, reports, terms, products, profiles, store and model."""
