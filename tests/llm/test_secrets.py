"""Encoded keys are found however their lines are wrapped.  All keys here are made up for the test."""

import base64

import pytest

from paymart.llm import secrets

# A made-up DER key: version 0, then octets that count up.
_DER = b"\x30\x81\x99\x02\x01\x00\x04\x81\x93" + bytes(range(147))
_LINES = [base64.b64encode(_DER).decode()[i : i + 64] for i in range(0, 208, 64)]
_OPENSSH = base64.b64encode(b"openssh-key-v1\0" + bytes(range(90))).decode()


def _structural(text):
    return [(text[a:b], kind) for a, b, kind in secrets.find(text) if kind in ("der_key", "openssh_key")]


@pytest.mark.parametrize("wrap", ["\n", "\r\n", "\n    ", " \n\t", "\\n", "\\r\\n", "\\\\n"])
def test_wrapped_keys(wrap):
    key = wrap.join(_LINES)
    for before in ("", "0123456789abcdef" * 3 + wrap):
        text = f"-----BEGIN PRIVATE KEY-----{wrap}{before}{key}{wrap}-----END PRIVATE KEY-----"
        assert _structural(text) == [(key, "der_key")]
        assert _structural(f"{before}{key}{wrap}more words") == [(key, "der_key")]
    key = wrap.join([_OPENSSH[:70], _OPENSSH[70:]])
    assert _structural(f"-----BEGIN OPENSSH PRIVATE KEY-----{wrap}{key}{wrap}-----END") == [(key, "openssh_key")]


def test_hexadecimal_keys_of_either_case():
    for key in (_DER.hex(), _DER.hex().upper()):
        assert _structural(f"key {key} end") == [(key, "der_key")]
