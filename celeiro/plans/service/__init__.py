"""Access to the statistics services: endpoint definitions and landing of their responses."""
