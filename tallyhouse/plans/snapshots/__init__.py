"""Jobs that compare, audit and reconcile the two snapshots of the trip table."""
