"""Exports of the stored tables for analysts and partners."""
