"""Incremental UTF-8 decoding of chunks that may end in the middle of a character."""

_MAX_CHAR_BYTES = 4


def next_utf8_state(state: int, byte: int) -> int:
    """Return the decoder state after ``byte``: the number of continuation bytes still expected."""
    if 0x80 <= byte < 0xC0:
        return max(state - 1, 0)
    if 0xC2 <= byte < 0xF5:
        return 1 + (byte >= 0xE0) + (byte >= 0xF0)
    return 0


class Utf8Stream:
    """An incremental decoder that buffers an incomplete character. Invalid bytes become U+FFFD."""

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk and return its complete characters."""
        data = self._unfinished + data
        # Every lead byte resets the state machine, so only the last few bytes need scanning.
        state, char_start = 0, len(data)
        for i in range(max(len(data) - _MAX_CHAR_BYTES + 1, 0), len(data)):
            state = next_utf8_state(state, data[i])
            char_start = i if data[i] >= 0xC0 else char_start
        complete_end = char_start if state else len(data)
        self._unfinished = data[complete_end:]
        return data[:complete_end].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, replacing any incomplete sequence with U+FFFD."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
