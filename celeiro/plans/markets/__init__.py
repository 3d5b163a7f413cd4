"""Farm-input market analyses based on survey data, alone or compared with official statistics."""
