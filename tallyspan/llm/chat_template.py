"""Chat template turn markers, with escaping to prevent marker injection."""

import re

OPEN, CLOSE = "<turn>", "</turn>"

_ESCAPES = {"\\": r"\\", OPEN: r"\o", CLOSE: r"\c"}
_UNESCAPES = {escaped: plain for plain, escaped in _ESCAPES.items()} | {r"\n": "\n"}
_CONTROL_RE = re.compile("|".join(map(re.escape, _ESCAPES)))
_ESCAPED_RE = re.compile("|".join(map(re.escape, _UNESCAPES)))
_TURN_RE = re.compile(f"{OPEN}([^\n]*)\n(.*?){CLOSE}", re.DOTALL)


def escape(text: str) -> str:
    """Escape turn markers and backslashes in ``text``."""
    return _CONTROL_RE.sub(lambda match: _ESCAPES[match[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED_RE.sub(lambda match: _UNESCAPES[match[0]], text)


def format_header(role: str) -> str:
    """Format the role line that follows a turn's opening marker."""
    return escape(role).replace("\n", r"\n") + "\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse each turn (``OPEN``, header, escaped text, ``CLOSE``) into ``(role, text)``."""
    return [
        (unescape(role), unescape(text)) for role, text in _TURN_RE.findall(formatted)
    ]
