"""Published crop estimates: grain and sugarcane file ingestion and revision tracking."""
