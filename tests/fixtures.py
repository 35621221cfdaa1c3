"""Small hand-made inputs with ties, boundary values and bad rows."""

READINGS_SCHEMA = "seq long, id string, ts_ms long, temperature double"

# seq, id, ts_ms, temperature: first record, shared prefix, threshold value, window
# boundaries, tied maximum, out-of-order time and session gaps.
READINGS_SMALL = [
    (1, "sensor_1", 1000, 20.0),
    (2, "sensor_10", 2000, 50.0),
    (3, "sensor_1", 9999, 70.0),
    (4, "sensor_1", 10000, 70.0),
    (5, "sensor_2", 14999, 50.5),
    (6, "sensor_1", 15000, 30.0),
    (7, "sensor_2", 44999, 10.0),
    (8, "sensor_1", 5000, 15.0),
    (9, "sensor_2", 75000, 60.0),
]

# One key whose temperature equals its seq.
RAMP = [(i, "k", i * 1000, float(i)) for i in range(1, 17)]

# Lines and their single-space tokens under the trailing-empty-drop rule.
LINES_EDGE = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    (" ", []),
    ("a\tb", ["a\tb"]),
]
