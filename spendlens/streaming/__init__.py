"""Streaming: conversion credit and daily rollups maintained with Structured Streaming."""
