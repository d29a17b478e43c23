"""Run streaming queries and feed their messages to the detectors in event-time order."""
