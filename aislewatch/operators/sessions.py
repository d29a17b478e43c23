"""Per-robot message ordering and sessionization settings shared by the detectors."""

from aislewatch.primitives.timeline import Timeline

# An inactivity gap longer than this starts a new session and resets the robot's detector state.
SESSION_GAP_MS = 90_000

# Slices are shorter than the session gap, so a session can only start at a slice's first message.
ROBOT_TIMELINE = Timeline(
    keys=["robot_id"], time="ts", ties=["msg_id"], slice_width=60_000
)
