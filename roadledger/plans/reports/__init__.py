"""The eight standard reports: queries, output layouts, and jobs that publish them individually or together."""
