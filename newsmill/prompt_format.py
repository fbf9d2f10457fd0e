"""Prompt template constants. This module has no imports, so model processes start quickly."""

# The zero-shot prompt template: the prefix and suffix around the page text.
ANSWER_CUE = "Label:\n"
PROMPT_START = "[text]\n"
PROMPT_END = (
    "\n\n[Question]\nClassify the text above strictly into one of the following labels:\n"
    "- article\n- error\n- unknown\n\n" + ANSWER_CUE
)
