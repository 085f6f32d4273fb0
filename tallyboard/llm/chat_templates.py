"""Chat templates and helpers that locate turns in the output of any black-box template."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """A single chat message with its role and text."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


class TurnSpan(NamedTuple):
    """Half-open code point ranges of a turn and its text in the rendered output."""

    start: int
    stop: int
    text_start: int
    text_stop: int


class Rendering(NamedTuple):
    """Template output with per-turn spans and the indices of turns whose text was not found."""

    text: str
    spans: list[TurnSpan]
    rewrites_history: bool
    unlocated: set[int]


# (output length, text start, text stop) for a turn. Both offsets are -1 if the text is not found.
TurnLocation = tuple[int, int, int]

# Opening and closing delimiters for each role. Other roles are written to the output by name.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_BEGIN = "<s>"
_ROLE = "[ROLE]"
_ROLE_END = "[/ROLE]"
_OTHER_END = "[END]"
CONTROL_STRINGS = (
    _BEGIN,
    _ROLE,
    _ROLE_END,
    _OTHER_END,
    *sum(_ROLE_DELIMITERS.values(), ()),
)
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_CONTROL_ESCAPES = {
    control: f"{control[0]}\\{control[1:]}" for control in CONTROL_STRINGS
}
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}
# Placeholder texts that share no prefix or suffix, even after typical escaping or case conversion.
_PROBES = "q", "z"


def bracket_template(turns: Sequence[Turn]) -> str:
    """Wrap turns in control strings, escaping text and roles to prevent delimiter injection."""
    parts = [_BEGIN]
    for role, text in turns:
        opening, closing = _ROLE_DELIMITERS.get(role) or (
            _ROLE + escape(role) + _ROLE_END,
            _OTHER_END,
        )
        parts += opening, escape(text), closing
    return "".join(parts)


def parse_brackets(formatted: str) -> list[Turn]:
    """Parse ``bracket_template`` output back into turns."""
    segments = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for control, content in zip(
        segments[1::2], map(unescape, segments[2::2]), strict=True
    ):
        if control == _ROLE:
            custom_role = content
        elif control == _ROLE_END or control in _ROLE_BY_OPENING_DELIMITER:
            turns.append(
                Turn(_ROLE_BY_OPENING_DELIMITER.get(control, custom_role), content)
            )
    return turns


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    text = text.replace("\\", "\\\\")
    # The history is re-escaped for every prefix, so keep the common case to a cheap check.
    if "<" in text or "[" in text:
        for control, escaped in _CONTROL_ESCAPES.items():
            text = text.replace(control, escaped)
    return text


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def locate_turns(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Compute turn spans by rendering successive prefixes and measuring what each turn appends.

    A template *rewrites history* if an output does not start with the previous output, for example
    when it drops reasoning from earlier answers. In that case turns are located in the final
    output, and each span runs from the end of the previous turn's text to the end of its own.
    """
    output = template(turns)
    turn_indices = range(len(turns))
    if (locations := sight_in_prefixes(template, turns, turn_indices)) is not None:
        return build_rendering(output, locations, rewrites_history=False)
    return build_rendering(
        output, sight_in_whole(template, turns, turn_indices), rewrites_history=True
    )


def sight_in_prefixes(
    template: Template, turns: Sequence[Turn], numbers: range
) -> list[TurnLocation] | None:
    """Locate each given turn in the prefix it ends, or return None if history is rewritten."""
    output = template(turns[: numbers.start]) if numbers.start else ""
    locations = []
    for index in numbers:
        previous_output = output
        output = template(turns[: index + 1])
        if not output.startswith(previous_output):
            return None
        locations.append(_locate_turn(template, turns[: index + 1], index, output))
    return locations


def sight_in_whole(
    template: Template, turns: Sequence[Turn], numbers: range
) -> list[TurnLocation]:
    """Locate the given turns in the fully rendered conversation."""
    output = template(turns)
    return [_locate_turn(template, turns, index, output) for index in numbers]


def build_rendering(
    output: str, locations: Sequence[TurnLocation], rewrites_history: bool
) -> Rendering:
    """Build contiguous spans covering the whole output from the locations of all turns."""
    spans, unlocated, start = [], set(), 0
    for index, (stop, text_start, text_stop) in enumerate(locations):
        if text_start < start:
            text_start = text_stop = start
            unlocated.add(index)
        if rewrites_history and index + 1 < len(locations):
            stop = text_stop
        spans.append(TurnSpan(start, stop, text_start, text_stop))
        start = stop
    return Rendering(output, spans, rewrites_history, unlocated)


def _locate_turn(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> TurnLocation:
    """Locate a turn's text by substituting probes and finding the unchanged prefix and suffix.

    The offsets are -1 if the template drops the text or the surrounding output depends on it.
    """
    output_a, output_b = (
        template(
            [*turns[:index], turns[index]._replace(text=probe), *turns[index + 1 :]]
        )
        for probe in _PROBES
    )
    prefix_len = _common_prefix_length(output_a, output_b)
    suffix_len = _common_prefix_length(
        output_a[prefix_len:][::-1], output_b[prefix_len:][::-1]
    )
    context_matches = output.startswith(output_a[:prefix_len]) and output.endswith(
        output_a[len(output_a) - suffix_len :]
    )
    if (
        output_a != output_b
        and context_matches
        and prefix_len <= len(output) - suffix_len
    ):
        return len(output), prefix_len, len(output) - suffix_len
    return len(output), -1, -1


def _common_prefix_length(left: str, right: str) -> int:
    """Binary search for the common prefix length, comparing only the unverified range each step."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low
