"""Regression models for hourly demand, trip fare and trip duration."""
