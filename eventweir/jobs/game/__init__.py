"""Jobs that process game server events and logs."""
