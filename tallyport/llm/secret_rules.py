"""Regular expression rules for secret detection."""

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds the leftmost non-overlapping matches of a Java regex ``pattern``.

    The pattern must not match the empty string. Capture group ``group`` holds the secret and must
    end where the match ends. A match whose secret is shorter than ``least_length`` is dropped, but
    still consumes its text, so no other match of the rule can overlap it.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials in their issuers' published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:\s+(?:Proc-Type|DEK-Info):.*){0,2}[A-Za-z0-9+/=\s\\]++"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("github_token", r"g(?:h[pousr]_[A-Za-z0-9]{36,}|ithub_pat_\w{40,})"),
    SecretRule("slack_token", r"xox[abprs]-[0-9]+-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[\w-]{35}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@\[\]]++)(?=@)", group=1, least_length=4
    ),
)

RULES = BASE_RULES + FORMAT_RULES
