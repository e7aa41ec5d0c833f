"""DataFrame operators: columns, locations, profiles, quality, census, clustering, reports."""
