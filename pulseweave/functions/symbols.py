"""Groups of beat annotation symbols. Symbols are case-sensitive: ``A`` and ``a`` are different beat types."""

# Ectopic beats, grouped by origin for the detection rules.
VENTRICULAR = ("V", "E", "F")
ATRIAL = ("A", "a", "J", "S", "j")

# Beats included in a recording's heart-rate series.
RATE_BEATS = ("N", "L", "R", "A", "V", "F", "J")

# Sinus beats, whose intervals are used to measure heart-rate variability.
SINUS = ("N", "L", "R")

PACED = ("/", "f")
PREMATURE_VENTRICULAR = "V"
NOISE = "~"
