"""Analytical reports. Unless stated otherwise, functions expect the latest delivered record for each key."""
