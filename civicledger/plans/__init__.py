"""Plans that compose operators into the warehouse and its published queries."""
