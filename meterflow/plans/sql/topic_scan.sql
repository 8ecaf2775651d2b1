SELECT key, value, topic, "partition", "offset" FROM msg
WHERE topic IN ('sensors.electrical', 'sensors.hvac', 'sensors.thermo', 'sensors.water',
                'sensors.motion', 'sensors.totalenergy', 'sensors.totalwater')
