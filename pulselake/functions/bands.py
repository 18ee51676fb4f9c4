"""Wristband MAC address helpers and heart-rate range validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of a plausible heart rate, in beats per minute.
MIN_PLAUSIBLE_BPM = 40
MAX_PLAUSIBLE_BPM = 220

# The first three octets of a MAC address (the OUI) identify the vendor.
VENDOR_PREFIX_LENGTH = 8


def is_plausible(heartrate: Column) -> Column:
    """Check whether a heart rate is within the physiologically plausible range."""
    return heartrate.between(MIN_PLAUSIBLE_BPM, MAX_PLAUSIBLE_BPM)


def vendor_prefix(mac: Column | str) -> Column:
    """Extract the vendor prefix (OUI) from a MAC address."""
    return F.substring(mac, 1, VENDOR_PREFIX_LENGTH)


def is_well_formed_mac(mac: Column) -> Column:
    """Check whether a MAC address is exactly six colon-separated hex pairs."""
    return mac.rlike(r"^[0-9a-fA-F]{2}(:[0-9a-fA-F]{2}){5}\z")
