SELECT sighting_id, neghbor, ward FROM zoned_observations
