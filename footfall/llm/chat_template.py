"""Chat templates: allowed role transitions, turn delimiters and loss masking."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import product

ESCAPE = "\\"
ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class RoleFormat:
    """A turn's format: ``opening``, text, ``closing``. The flags include the text and closing marker in the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles, and the format of each role.

    ``transitions`` maps each state to its allowed next roles and their target states. A conversation starts in the
    first state and is complete if it ends in one of ``final_states``. A role without a format is rendered by name
    between the first two ``named_role`` markers, so no turn is dropped.

    Text is escaped to prevent marker injection: a backslash is inserted after the first character of any marker in
    the text, and existing backslashes are doubled.
    """

    formats: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: frozenset[str]
    named_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        target_states = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if not (target_states | self.final_states) <= self.transitions.keys():
            raise ValueError("every state needs an entry in transitions")
        if len(
            {fmt.opening for fmt in self.formats.values()} | {self.named_role[0]}
        ) <= len(self.formats):
            raise ValueError("every role needs an opening of its own")
        for marker, other in product(self.controls, repeat=2):
            overlaps = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or ESCAPE in marker
                or overlaps
                or (marker != other and marker in other)
            ):
                raise ValueError(
                    f"the markers {marker!r} and {other!r} cannot be told from text"
                )

    @property
    def controls(self) -> list[str]:
        """All control strings: role markers and reserved tokens."""
        markers = (
            marker
            for fmt in self.formats.values()
            for marker in (fmt.opening, fmt.closing)
        )
        return sorted({*markers, *self.named_role, *self.reserved})

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in a formatted conversation."""
        role_by_opening = {fmt.opening: role for role, fmt in self.formats.items()}
        parts = iter(
            re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)[1:]
        )
        for marker, text in zip(parts, parts):
            role = role_by_opening.get(marker)
            if role is None:
                role, _, text = unescape(text), next(parts), next(parts)
            yield role, unescape(text)
            next(parts), next(parts)


def unescape(text: str) -> str:
    return ESCAPE_PATTERN.sub(r"\1", text)


def extract_loss_text(segments: Iterable[Mapping]) -> str:
    """Concatenate the unescaped text of the segments that contribute to the loss."""
    return "".join(unescape(segment["text"]) for segment in segments if segment["loss"])


INSTRUCT_TEMPLATE = ChatTemplate(
    formats={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", loss=True),
    },
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=frozenset({"answered"}),
    reserved=("<s>",),
)
