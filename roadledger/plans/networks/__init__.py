"""Graph analysis of crashes connected through shared vehicles."""
