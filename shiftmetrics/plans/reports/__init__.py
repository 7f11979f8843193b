"""Reports for operators and capacity planners, by shift, group and day."""
