{{both_venues}}
