"""Jobs that process the web shop's cart events and product views."""
