"""Encode feed messages in protobuf wire format, independently of the protobuf runtime."""

from itertools import groupby


def encode_field(field_number: int, value: int | str | bytes | None) -> bytes:
    """Encode a single protobuf field, returning empty bytes for ``None``."""
    if value is None:
        return b""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value % 2**64)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data


def encode_feed_message(epoch: int | None, updates: list[dict]) -> bytes:
    """Encode a feed message that flattens to the given history rows."""

    def get_trip_key(row: dict) -> tuple:
        key_columns = "entity_id", "trip_id", "start_time", "start_date", "route_id"
        return (
            *(row[name] or None for name in key_columns),
            row["trip_update_timestamp_epoch"],
        )

    message = encode_field(1, encode_field(1, "2.0") + encode_field(3, epoch))
    for (
        entity_id,
        trip_id,
        start_time,
        start_date,
        route_id,
        updated_at,
    ), stops in groupby(updates, get_trip_key):
        trip_descriptor = (
            encode_field(1, trip_id)
            + encode_field(2, start_time)
            + encode_field(3, start_date)
            + encode_field(5, route_id)
        )
        stop_time_updates = b"".join(
            encode_field(2, _encode_stop_update(stop)) for stop in stops
        )
        trip_update = (
            encode_field(1, trip_descriptor)
            + stop_time_updates
            + encode_field(4, updated_at)
        )
        message += encode_field(
            2, encode_field(1, entity_id) + encode_field(3, trip_update)
        )
    return message


def _encode_stop_update(row: dict) -> bytes:
    def encode_event(epoch: int | None) -> bytes | None:
        return None if epoch is None else encode_field(2, epoch or None)

    events = encode_field(2, encode_event(row["arrival_time_epoch"])) + encode_field(
        3, encode_event(row["departure_time_epoch"])
    )
    return (
        encode_field(1, row["stop_sequence"])
        + events
        + encode_field(4, row["stop_id"] or None)
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
