"""Operators that prepare text for training language models. Nothing else in the library depends on them.

All operators follow the same conventions. Texts are processed in full. Added columns overwrite input columns
of the same name, and all other columns pass through unchanged. Empty input produces an empty result.
"""
