"""Domain constants shared by every job.

These values define the congestion rule, the vehicle classes of the detector
and the wire formats the edge devices use.
"""

# Detector (COCO) class ids that count as vehicles, and the name each one gets.
VEHICLE_CLASSES = {2: "car", 3: "motorbike", 5: "bus", 7: "truck"}
VEHICLE_NAMES = ("car", "motorbike", "bus", "truck")

# Congestion score weights per vehicle class, in tenths so the score is exact:
# car 1.0, motorbike 0.4, bus 2.5, truck 2.5.
SCORE_WEIGHTS_TENTHS = {"car": 10, "motorbike": 4, "bus": 25, "truck": 25}

# Grade cuts on the score: below 5 is grade 1, below 10 grade 2, below 15
# grade 3, below 20 grade 4, anything else grade 5.
GRADE_CUTS = (5, 10, 15, 20)
HEAVY_GRADE = 4

# The CSV log header, columns in name order.
LOG_HEADER_FIELDS = (
    "bus", "car", "location", "motorbike", "timestamp_utc",
    "total_vehicles", "traffic_status", "truck",
)
LOG_HEADER = ",".join(LOG_HEADER_FIELDS)

# Id that unregistered edge devices report out of the box; several devices
# share it, so it is never a single junction.
FACTORY_DEFAULT_ID = "65f1c0de0000a1b2c3d4e5f6"

# The cameras stand in UTC+7; local calendars shift UTC times by this much.
LOCAL_OFFSET_HOURS = 7

# Sliding windows: 180 s long, starting every 15 s, complete at 12 rows.
WINDOW_SECONDS = 180
SLIDE_SECONDS = 15
SEQUENCE_LENGTH = 12

# Gap after which a camera's series starts a new session or run.
SESSION_GAP_SECONDS = 60
LATE_SECONDS = 60

# Forecast features, in network input order.
FEATURES = ("car", "motorbike", "bus", "truck", "hour", "dayofweek")

OBSERVATION_TOPIC = "traffic.observations"
