"""Models trained on log, event and attendee data. All training runs on the cluster."""
