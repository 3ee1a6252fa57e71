"""The jobs of each flow: fleet, targets, submit, dispatch, replies, accounting, analysis."""
