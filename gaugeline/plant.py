"""Plant configuration: sensor measures, broker topics and operating limits."""

from dataclasses import dataclass

MEASURES = ("volt", "rotate", "pressure", "vibration")

# Sensor pairs whose correlations are included in a machine's profile.
MEASURE_PAIRS = (
    ("volt", "rotate"),
    ("volt", "vibration"),
    ("volt", "pressure"),
    ("rotate", "vibration"),
    ("rotate", "pressure"),
    ("pressure", "vibration"),
)

PROBES = tuple(f"t_data_{zone}_{probe}" for zone in (1, 2, 3) for probe in (1, 2, 3))
PROCESS_SENSORS = (*PROBES, "feed_rate", "moisture")
WATCHED_PROBE = "t_data_1_1"

# Operating limits for the monitored probe and machine voltage. Ranges are inclusive.
PROBE_RANGE = (220, 282)
PROBE_LIMIT = 250
VOLT_RANGE = (22, 24)
VOLT_ON = 30
VOLT_HIGH = 200

# Base URL of the read service; append a document's public ID to get its URL.
DOCUMENT_BASE_URL = "http://127.0.0.1:5000/api/"


@dataclass(frozen=True)
class Feed:
    """Topics whose JSON messages contain one measure alongside ``ts`` and ``machine_name``.

    ``pattern`` is a regex matching the full topic name, ``member`` is the JSON field
    holding the numeric value, and ``measure`` is the name it is stored under.
    """

    pattern: str
    member: str
    measure: str


# Topic names, JSON fields and stored names. The collections spell pressure as "pression".
TEMPERATURE_FEED = Feed("topic-machine1", "temp", "temperature")
HUMIDITY_FEED = Feed("topic-machine2", "humd", "humidity")
PRESSURE_FEED = Feed("topic-machine3", "pres", "pression")
SIDE_TOPICS = ("machine1", "topic-1")

MAIN_FEEDS = (TEMPERATURE_FEED, HUMIDITY_FEED, PRESSURE_FEED)
KNOWN_FEEDS = (*MAIN_FEEDS, Feed("|".join(SIDE_TOPICS), "temp", "temperature"))
ANY_TOPIC_FEED = Feed("(?s).*", "temp", "temperature")
