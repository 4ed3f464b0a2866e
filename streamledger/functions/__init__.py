"""Column expressions and payload codecs: scalar rules of the message formats."""
