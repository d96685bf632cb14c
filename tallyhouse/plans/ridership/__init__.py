"""Route, station and network reports built on station-pair trip counts."""
