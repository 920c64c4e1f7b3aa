"""Standard device labels, all derived from the device id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fleet-wide label formats. MAC labels use the device's offset from FIRST_DEVICE_ID.
TITLE_FORMAT = "Medidor %d"
CODE_FORMAT = "COD%05d"
SERIAL_FORMAT = "TE%d"
MAC_FORMAT = "aa:bb:cc:dd:ee:%02x"
FIRST_DEVICE_ID = 1000


def title(device_id: Column) -> Column:
    """Return the display name."""
    return F.format_string(TITLE_FORMAT, device_id)


def code(device_id: Column) -> Column:
    """Return the inventory code. Short ids are zero-padded and long ones are never truncated."""
    return F.format_string(CODE_FORMAT, device_id)


def serial(device_id: Column) -> Column:
    """Return the serial number."""
    return F.format_string(SERIAL_FORMAT, device_id)


def mac_address(device_id: Column) -> Column:
    """Return the MAC label, or null for an id below ``FIRST_DEVICE_ID``."""
    return F.when(
        device_id >= FIRST_DEVICE_ID,
        F.format_string(MAC_FORMAT, device_id - FIRST_DEVICE_ID),
    )
